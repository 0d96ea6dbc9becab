"""Jobs composed from the operators: the warehouse load, the customer report,
its incremental refresh, audits and analytics over the star."""
