"""Online shop export parsing and reports on clicks, customers, catalog, orders and cohorts."""
