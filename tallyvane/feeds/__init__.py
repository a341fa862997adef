"""Parse landed JSON responses into typed rows, recording a reason for every rejection."""
