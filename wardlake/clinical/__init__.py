"""Hospital-specific analytics: identity resolution, lab results, reports and models."""
