"""Data quality audits that explain what is dropped, rejected or overwritten during loads."""
