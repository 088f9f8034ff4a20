"""DataFrame -> DataFrame operators: feeds, the mart, reports, checks and file decisions."""
