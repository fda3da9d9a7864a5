"""Load jobs for the staging, bronze and silver layers and their derived tables."""
