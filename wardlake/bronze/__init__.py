"""Bronze layer: raw FHIR resources as delivered, with one table per resource type."""
