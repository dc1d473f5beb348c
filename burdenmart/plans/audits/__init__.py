"""Data quality audits that find and quantify issues in deliveries, staging and the star schema."""
