"""Predictive models trained on the loaded tables. Training runs in Spark; only model parameters leave the cluster."""
