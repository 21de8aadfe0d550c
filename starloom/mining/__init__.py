"""Pattern mining and predictive models for sales data."""
