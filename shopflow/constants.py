"""Names and parameters shared by the jobs."""

# Event types that are routed, and the topic each goes to.
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
VIEWS_TOPIC = "views"
PURCHASES_TOPIC = "purchases"
EVENT_ROUTES = {VIEW: VIEWS_TOPIC, PURCHASE: PURCHASES_TOPIC}

# Output topics of the counting and leaderboard jobs, per input topic / metric.
TOP_VIEWS_TOPIC = "top-views"
TOP_PURCHASES_TOPIC = "top-purchases"
OUTPUT_TOPICS = {VIEWS_TOPIC: TOP_VIEWS_TOPIC, PURCHASES_TOPIC: TOP_PURCHASES_TOPIC}

# Metrics ranked by the leaderboard.
METRICS = ("views", "purchases")

# Defaults of the leaderboard.
WINDOW = "1 minute"
WATERMARK_DELAY = "30 seconds"
TOP_K = 5

# Pattern of event times in lines and messages ("2024-03-04 00:04:30 UTC");
# the zone is read from the text.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"
