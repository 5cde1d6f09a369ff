"""Multi-dataset jobs: the HR rewrites, publishing, registration, spec runs, JSON tree
conversion, catalog reports and the product load."""
