"""Jobs that fulfill data subject access, rectification and erasure requests and protect retained data."""
