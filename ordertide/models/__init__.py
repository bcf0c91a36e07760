"""Models trained on the archive: cancellation, segments, demand, recommendations and outliers."""
