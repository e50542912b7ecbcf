"""Standard reports on the marketplace's catalog, transactions, users and sellers."""
