"""Exceptions raised by clicksieve jobs."""


class ClicksieveError(Exception):
    """Base class for all clicksieve errors."""


class ConfigurationError(ClicksieveError):
    """The Spark session is missing a setting required by the job."""


class SchemaError(ClicksieveError, ValueError):
    """A declared column is missing from an input table or has an incompatible type."""


class RejectedRowsError(ClicksieveError, ValueError):
    """A strict run found invalid rows that a lenient run would have quarantined."""


class MissingClassError(ClicksieveError, ValueError):
    """The labelled clicks are missing the positive (install) or negative class."""


class ModelSizeError(ClicksieveError, ValueError):
    """The model would require more coefficients than fit in memory."""


class ConvergenceError(ClicksieveError):
    """Model fitting failed to converge even though an optimum exists."""


class ChangedInputError(ClicksieveError):
    """An input file changed after a stream ingested it."""


class ModelMismatchError(ClicksieveError):
    """A saved and reloaded model produces different scores from the fitted model."""


class ConcurrentWriteError(ClicksieveError):
    """Another run committed to a stored table while this one was writing."""
