"""Mart metrics broken down by company, operator, province and price series."""
