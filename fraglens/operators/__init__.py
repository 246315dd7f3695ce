"""DataFrame -> DataFrame operators of the weekly job."""
