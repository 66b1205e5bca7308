"""Model training, storage and scoring: forests, boosted trees and logistic stacking."""
