"""Multi-step jobs that build a database, install the SQL layer and run sets of reports."""
