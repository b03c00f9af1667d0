"""DataFrame -> DataFrame steps that the reports are composed of."""
