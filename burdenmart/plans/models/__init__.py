"""Statistical models of cost, mortality and demand, fitted on aggregates of the staged records."""
