"""Stage raw inbound lines as transactions and keep a history of the records they supersede."""
