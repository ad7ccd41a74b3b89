"""National analyses of population, income, services and territory."""
