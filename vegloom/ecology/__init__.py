"""Community ecology analyses of the survey data: diversity, habitats, associations and trends."""
