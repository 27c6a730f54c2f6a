"""Read-only data quality audits for deliveries and warehouses. Findings never raise errors."""
