"""Statistical and machine learning models of disk lifetime, failure risk and temperature."""
