from corretaje.cli import main

main()
