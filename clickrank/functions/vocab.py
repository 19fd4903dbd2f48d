"""Fixed vocabularies of the destination-ranking domain.

These values must match the data and the trained models exactly, so they are
written out once here and imported everywhere else.
"""

# The twelve destination classes in label order; every probability vector is
# laid out in this order (sorted by code point, so "other" comes last).
LABELS = ["AU", "CA", "DE", "ES", "FR", "GB", "IT", "NDF", "NL", "PT", "US", "other"]

# Canonical gender spellings accepted by the serving model.
GENDERS = ["-unknown-", "FEMALE", "MALE", "OTHER"]

# Canonical device names accepted by the serving model.
DEVICES = [
    "Android App Unknown Phone/Tablet",
    "Android Phone",
    "Android Tablet",
    "Chromebook",
    "Connected TV",
    "Desktop (Other)",
    "iPad",
    "iPhone",
    "Linux Desktop",
    "Mac Desktop",
    "SmartTV",
    "Tablet",
    "Windows Desktop",
    "Windows Phone",
    "-unknown-",
]

# Signup methods the serving model knows; anything else is invalid in a request
# and becomes "basic" when training.
SIGNUP_METHODS = ["basic", "facebook", "google"]

# Booking-intent steps, matched on action_detail.
BOOKING_DETAILS = [
    "booking_request",
    "payment_instruments",
    "payment_methods",
    "pending",
    "reservations",
    "at_checkpoint",
    "apply_reservation",
    "change_or_alter",
    "instant_book",
]

# Search actions and review actions, matched on action.
SEARCH_ACTIONS = ["search_results", "search", "ajax_search_filter"]
REVIEW_ACTIONS = ["reviews", "listing_reviews"]

# Steps from signup to a booking, in order.
FUNNEL_STEPS = ["signup", "activity", "search", "intent", "booking"]

# Text tokens a CSV reader treats as missing values.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Columns that leak the outcome and are never model inputs.
LEAKAGE_COLUMNS = ["date_first_booking", "timestamp_first_active"]
TARGET = "country_destination"

# Categorical user columns: the nine filled with "Unknown" when cleaning, and
# the ten (with signup_flow as text) that the ordinal encoder fits.
USER_CATEGORIES = [
    "gender",
    "first_browser",
    "language",
    "affiliate_channel",
    "signup_method",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
]
ORDINAL_COLUMNS = [
    "gender",
    "signup_method",
    "signup_flow",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
]
# The nine columns coded on training and test users together.
LABEL_CODE_COLUMNS = [
    "gender",
    "signup_method",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
]

# Age edges of the right-closed bands, as used by the research preset and
# the top-5 preset respectively.
AGE_EDGES_R = [0, 24, 29, 34, 39, 44, 54, 64, 100]
AGE_EDGES_T = [0, 24, 34, 44, 54, 64, 100]

# Reference date for "days since account creation".
AS_OF_DATE = "2014-06-30"

# Display names of the destination codes, in label order.
DISPLAY_NAMES = {
    "AU": "Australia",
    "CA": "Canada",
    "DE": "Germany",
    "ES": "Spain",
    "FR": "France",
    "GB": "United Kingdom",
    "IT": "Italy",
    "NDF": "No Destination Found",
    "NL": "Netherlands",
    "PT": "Portugal",
    "US": "United States",
    "other": "Other Country",
}
