"""Exceptions raised by this package. Invalid rows are reported as data rather than raised as exceptions."""


class LoadwrightError(Exception):
    """Base class for all exceptions in this package."""


class ConfigurationError(LoadwrightError, ValueError):
    """Raised when a schema, mapping, step or flow definition is invalid."""


class StepFailed(LoadwrightError):
    """Raised when a step rejects its input, for example because a blocking check failed."""


class NothingImported(StepFailed):
    """Raised when an import rejects all of its non-empty input.

    Its validation results, quarantined records and notes are still written.
    """


class FlowFailed(LoadwrightError):
    """Raised when a step failure aborts its flow. The step's exception is available as ``__cause__``."""

    def __init__(self, flow_name: str, flow_run_id: int, reason: str):
        super().__init__(f"Run {flow_run_id} of flow '{flow_name}' failed: {reason}")
        self.flow_name = flow_name
        self.flow_run_id = flow_run_id


def validate_choice(setting_name: str, value: str, choices) -> None:
    """Raise ``ConfigurationError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ConfigurationError(
            f"Unknown {setting_name} '{value}'; expected one of {', '.join(choices)}"
        )


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting the query plans and stack traces that Spark appends."""
    return str(error).strip().partition("\n")[0] or type(error).__name__
