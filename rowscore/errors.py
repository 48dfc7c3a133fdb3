"""Error kinds carried in the ``error`` struct of a run result.

These are the wire values of the result format; the first four are the
ones this library produces itself.
"""

INPUT_ERROR = "input_error"          # the request broke a type, presence or constraint rule
STEP_ERROR = "pipeline_error"        # an exception raised by the model's own code
STARTUP_ERROR = "startup_error"      # the model failed to load
UNKNOWN_ERROR = "unknown"
# Kinds reported by the serving side.
SERVING_ERRORS = ("cuda_oom", "cuda_error", "oom", "timeout")

# HTTP status of a delivered result per outcome; every other error kind is 500.
OUTCOME_STATUS = {"success": 200, STEP_ERROR: 200, STARTUP_ERROR: 200, INPUT_ERROR: 400}
