"""Where sales records come from and where tables go: staging tables, export files, JDBC, the warehouse."""
