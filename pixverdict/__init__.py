"""Real/fake image scoring, dataset preparation and classifier training as Spark jobs."""
