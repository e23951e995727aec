"""Reading inputs and writing the warehouse, summaries and staging."""
