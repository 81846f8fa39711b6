"""Reading declared tables and the warehouse storage layout."""
