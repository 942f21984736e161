"""Premium receipts: loading, holds, search and reprocessing."""
