"""Model families, the distributed trainer and the estimator API."""
