"""Statistical models of the loaded flights.

Each model is fitted on sums, moments or weighted counts from a single aggregation, so the cost of
fitting doesn't grow with the number of flights and no sampling is needed.
"""

import datetime

# Train/test split: models are trained on flights before this date and evaluated on the rest.
HOLDOUT_START = datetime.date(2015, 11, 1)
