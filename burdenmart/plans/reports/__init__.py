"""Star schema measures and the dashboards and reports built on them."""
