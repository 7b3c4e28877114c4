"""Rule lists as data: platform patterns, URL reject lists, job-path keywords, scan hosts.

These values decide results and must stay exactly as listed (order included).
"""

# The job board's own domain; links containing it are internal.
BOARD_DOMAIN = "board.example"
BOARD_BASE = "https://board.example"

# Applicant-tracking platforms: (name, regular expression), tested in this order against the
# lower-cased URL, unanchored; the first rule that occurs anywhere wins.
PLATFORM_RULES = [
    ("lever", r"lever\.co|jobs\.lever\."),
    ("greenhouse", r"greenhouse\.io|boards\.greenhouse|jobs\.greenhouse|job-boards\.greenhouse"),
    ("successfactors", r"sapsf\.com|successfactors\.com"),
    ("workday", r"workday\.com|myworkdayjobs\.com"),
    ("adp", r"adp\.com"),
    ("ashhqby", r"ashhq\.by|ashhqby"),
    ("smartrecruiters", r"smartrecruiters\.com"),
    ("icims", r"icims\.com"),
    ("jobvite", r"jobvite\.com"),
    ("taleo", r"taleo\.net|taleocdn"),
    ("workable", r"workable\.com"),
    ("bamboohr", r"bamboohr\.com"),
    ("paycom", r"paycom\.com"),
    ("paychex", r"paychex\.com"),
    ("ultipro", r"ultipro\.com"),
    ("linkedin", r"linkedin\.com/jobs"),
    ("indeed", r"indeed\.com"),
    ("ashby", r"ashbyhq\.com"),
    ("recruitee", r"recruitee\.com"),
    ("teamtailor", r"teamtailor\.com"),
    ("personio", r"personio\.com"),
    ("oraclecloud", r"oraclecloud\.com"),
    ("applytojob", r"applytojob\.com"),
    ("brassring", r"brassring\.com"),
    ("rippling", r"rippling\.com"),
    ("paylocity", r"paylocity\.com"),
    ("breezy", r"breezy\.hr"),
    ("jazz", r"jazz\.co"),
    ("pinpoint", r"pinpointrecruitment\.com"),
    ("dover", r"dover\.com"),
    ("phenom", r"phenompeople\.com"),
    ("google", r"careers\.google\.com/jobs|careers\.google\.com/intl"),
    ("apple", r"jobs\.apple\.com"),
    ("microsoft", r"microsoft\.com/.*careers"),
    ("workday", r"workdayjobs\.com"),
]

# Social and sharing domains (substring test on the lower-cased URL).
SOCIAL_DOMAINS = [
    "reddit.com", "twitter.com", "x.com", "facebook.com", "linkedin.com/share",
    "linkedin.com/feed", "t.co", "wa.me", "telegram.me", "whatsapp.com",
]

# File extensions that mark downloads (tested on the path before '?' and '#').
FILE_EXTENSIONS = [".pdf", ".doc", ".docx", ".xls", ".xlsx", ".png", ".jpg", ".jpeg", ".gif", ".zip"]

# Policy and non-job path fragments (substring test on the lower-cased URL).
POLICY_SEGMENTS = [
    "/eeo", "equal-employment", "equal_employment", "/diversity", "/inclusion", "/accessibility",
    "/privacy", "/terms", "/legal", "/cookie", "/sitemap", "/about", "/contact", "/press", "/news",
    "/blog", "/faq", "/help", "/support", "/login", "/register", "/sign-in", "/sign-up", "/subscribe",
]

# Job-specific URL fragments (substring test on the lower-cased URL).
JOB_PATH_KEYWORDS = [
    "/job/", "/jobs/", "/job-detail", "/jobdetail", "/jobboard", "/apply/", "/apply?",
    "/careers/job", "/career/job", "/opening/", "/openings/", "/opportunity/", "/opportunities/",
    "/req/", "/requisition/", "/vacancy/", "/vacancies/", "/position/", "/positions/", "/listing/",
    "/listings/", "jobid=", "job_id=", "referenceid=", "reqid=",
]

# Hosts whose URLs are harvested from raw page source. L = one DNS label, N = digits.
_L = r"[a-z0-9-]+"
SCAN_HOSTS = [
    rf"{_L}\.lever\.co", r"jobs\.lever\.co", r"boards\.greenhouse\.io", rf"{_L}\.greenhouse\.io",
    r"jobs\.greenhouse\.io", r"job-boards\.greenhouse\.io", rf"{_L}\.wd\d+\.myworkdayjobs\.com",
    rf"{_L}\.myworkdayjobs\.com", rf"{_L}\.workday\.com", rf"{_L}\.successfactors\.com",
    rf"{_L}\.sapsf\.com", rf"{_L}\.ashbyhq\.com", rf"{_L}\.smartrecruiters\.com", rf"{_L}\.icims\.com",
    rf"{_L}\.jobvite\.com", rf"{_L}\.taleo\.net", rf"{_L}\.workable\.com", rf"{_L}\.bamboohr\.com",
    rf"{_L}\.recruitee\.com", rf"{_L}\.teamtailor\.com", rf"{_L}\.personio\.com",
    rf"{_L}\.rippling\.com", rf"{_L}\.paylocity\.com", rf"{_L}\.breezy\.hr", rf"{_L}\.jazz\.co",
    rf"{_L}\.applytojob\.com", rf"{_L}\.brassring\.com", rf"{_L}\.oraclecloud\.com",
    rf"{_L}\.fa\.ocs\.oraclecloud\.com", rf"{_L}\.phenompeople\.com/(?:careers|jobs)", rf"{_L}\.dover\.com",
    rf"{_L}\.pinpointrecruitment\.com", rf"job-boards\.{_L}\.io",
]
# Characters that may follow a scanned host: '/', word characters as Python counts them (Unicode
# letters and numbers, '_'), '-', '.', '?', '=', '&', '%', '#', '@', '+'.
SCAN_TAIL = r"[/\p{L}\p{N}_\-.?=&%#@+]*"
SCAN_PATTERN = r"(?i)https?://(?:" + "|".join(SCAN_HOSTS) + r")" + SCAN_TAIL

# Date-window presets of the search form, in days (-1 = all time).
DATE_WINDOW_DAYS = {"today": 2, "24h": 2, "3d": 4, "1w": 14, "2w": 21, "all": -1}
DEFAULT_DATE_WINDOW_DAYS = 2
DEFAULT_KEYWORD = "AI"

# Empty-shell detail pages: known source lengths, or these div counts together with 7 links.
BLOCKED_PAGE_LENGTHS = [63178, 63180, 63183, 63184, 63170, 56140]
BLOCKED_PAGE_DIVS = [65, 77]
BLOCKED_PAGE_LINKS = 7

# Allowed values of the store's enumerated columns.
SITE_CATEGORIES = ["System integrator", "Consulting firm", "Staffing vendor", "Product Company"]
SELECTOR_TYPES = ["listing", "application"]
LISTING_STATUSES = ["discovered", "ready_to_apply", "applied", "failed", "blacklisted"]
APPLICATION_STATUSES = ["success", "failed", "skipped"]


def platform_names() -> list[str]:
    """Distinct platform names in rule order."""
    seen: list[str] = []
    for name, _ in PLATFORM_RULES:
        if name not in seen:
            seen.append(name)
    return seen
