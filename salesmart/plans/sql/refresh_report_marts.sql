SELECT * FROM {plans/build_report_marts}
