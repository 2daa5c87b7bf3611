"""Generic DataFrame operators shared by the business jobs."""
