"""Back-office operations: load chains, calculation runs, logs, backups and purges."""
