"""Input sources: tables, the ad-click topic, folders of files and report conditions."""
