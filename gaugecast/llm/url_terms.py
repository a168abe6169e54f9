"""Default URL filter vocabulary, covering pornography, gambling, rogue pharmacies, piracy and spam."""

# A single match on any of these terms blocks the URL.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "gangbang",
    "hentai",
    "keygen",
    "milf",
    "porn",
    "porno",
    "pornstar",
    "sexcam",
    "warez",
)

# These terms also have legitimate uses. Each weight reflects how strongly the term indicates an unwanted page.
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 0.6,
    "affiliate": 0.5,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "blackjack": 0.6,
    "bonus": 0.4,
    "buy": 0.3,
    "cams": 0.5,
    "casino": 0.8,
    "cheap": 0.4,
    "cialis": 0.9,
    "click": 0.4,
    "crack": 0.5,
    "dating": 0.4,
    "erotic": 0.7,
    "escort": 0.6,
    "escorts": 0.7,
    "fetish": 0.7,
    "free": 0.3,
    "gambling": 0.6,
    "girls": 0.3,
    "hot": 0.3,
    "jackpot": 0.7,
    "loans": 0.4,
    "lottery": 0.5,
    "naked": 0.6,
    "nude": 0.7,
    "payday": 0.6,
    "pharmacy": 0.5,
    "pills": 0.7,
    "poker": 0.6,
    "replica": 0.6,
    "roulette": 0.6,
    "sex": 0.6,
    "slots": 0.6,
    "spam": 0.6,
    "torrent": 0.6,
    "track": 0.5,
    "viagra": 0.9,
    "win": 0.3,
    "xxx": 0.9,
}
