"""DataFrame -> DataFrame analyses over the action log and the ad-click records."""
