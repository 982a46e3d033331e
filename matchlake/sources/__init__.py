"""Readers for legacy system exports, app requests and stored tables. All use explicit schemas."""
