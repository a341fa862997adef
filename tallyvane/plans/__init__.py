"""Restartable batch jobs that load landed responses into the warehouse and publish the study."""
