"""Models trained on a dump. Per-user and per-business parameters stay distributed in DataFrames."""

import datetime
import logging

# Default cutoff for time-based train/test splits. Models train on reviews before this date.
TRAINING_END = datetime.date(2016, 1, 1)
# Fallback rating to predict when there is no training data.
NEUTRAL_STARS = 3.0
SEED = 7
# Training normally stops on convergence. This limit only guards against fits that never converge.
MAX_ITERATIONS = 500


def warn_if_unconverged(model_name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        logging.getLogger(__name__).warning(
            "the %s has not converged in %d iterations", model_name, iterations
        )
