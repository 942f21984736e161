"""The sales organisation: position holders over time, reporting hierarchy and identifiers."""
