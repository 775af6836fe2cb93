"""Dashboard metrics for prices, consumption, facilities, states and subsidies."""
