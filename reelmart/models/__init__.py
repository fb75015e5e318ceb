"""ML models. Predictive models train on data before a cut-off date and are tested on later data."""
