SELECT * FROM {marts/customer_distribution_by_country}
