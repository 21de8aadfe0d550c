"""Incremental loads that merge changes into existing tables instead of rebuilding them."""
