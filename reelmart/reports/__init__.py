"""Back-office reports on the operational tables: directories, sales, accounts and stock."""
