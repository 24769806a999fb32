"""Start an alert stream with ``spark-submit run_alerts.py``; ``--help`` lists the options."""

from roomsense.cli import main

if __name__ == "__main__":
    main()
