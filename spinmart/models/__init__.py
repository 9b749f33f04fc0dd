"""Predictive models trained on staged events and evaluated on later events."""
