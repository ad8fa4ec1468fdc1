"""Reports for cluster administrators and users."""
