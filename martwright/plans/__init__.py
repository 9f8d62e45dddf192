"""Jobs and models for the three feeds: a marketplace, a weather service and passenger lists."""
