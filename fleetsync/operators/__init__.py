"""DataFrame-in, DataFrame-out operators of the sync jobs and the fleet reports."""
