"""Default settings for jobs."""

from bookwright.settings import Settings

STANDARD_SETTINGS = Settings(home_currency="USD")
ALL_SOURCES_SETTINGS = STANDARD_SETTINGS.with_all_sources()
CORRECTED_SETTINGS = ALL_SOURCES_SETTINGS.but(corrected=True)
