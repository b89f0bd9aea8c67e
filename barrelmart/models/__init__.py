"""Staging views, marts, and intermediate models shared by other jobs."""
