"""Gold layer: patient-level and population-level tables for dashboards and the model."""
