"""Reports for manually verifying a completed migration."""
