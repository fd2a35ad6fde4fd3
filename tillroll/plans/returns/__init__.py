"""Reconcile the cancellations dropped during cleaning with purchases."""
