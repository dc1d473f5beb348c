"""The star schema: five dimensions, two fact tables, and the jobs that build and serve them."""
