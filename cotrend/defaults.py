"""Default values for job parameters."""

from datetime import date

# History starts strictly after this date. It is also the high-water mark for a series with no stored rows.
START_DATE = date(2020, 1, 1)

# A review that contains one of these words counts as a scent complaint.
SCENT_WORDS = ("scent", "smell", "fragrance")
SCENT_PATTERN = "|".join(SCENT_WORDS)

# Tag and exact class attribute of the elements that contain a review's text and date.
REVIEW_BLOCK_SELECTOR = ("div", "a-row a-spacing-small review-data")
DATE_LABEL_SELECTOR = ("span", "a-size-base a-color-secondary review-date")

# Number of featured reviews at the top of a page. They have a date label but no text block.
FEATURED_LABEL_COUNT = 2

# Placeholder text shown in place of a photo or video.
MEDIA_PLACEHOLDER = "The media could not be loaded."

# Inclusive code point ranges removed from review text. The first range also covers the CJK scripts.
EMOJI_RANGES = ((0x24C2, 0x1F251), (0x1F300, 0x1F64F), (0x1F680, 0x1F6FF))

# Fill value for a missing category or area in reports.
UNKNOWN = "unknown"
