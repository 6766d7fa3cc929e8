"""Models trained on the archive: routines, triage, forecasts, outings and wandering."""
