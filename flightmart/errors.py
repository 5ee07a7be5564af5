"""User-facing exceptions raised by jobs."""


class FlightmartError(Exception):
    """Base class for this library's exceptions."""


class ConfigurationError(FlightmartError):
    """A required setting is missing."""


class MissingInputError(FlightmartError):
    """A required directory, table or column does not exist."""


class QualityGateError(FlightmartError):
    """Cleaned data failed a blocking check and must not be published."""
