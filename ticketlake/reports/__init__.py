"""Service-desk reports over bronze, silver and the ticket history."""
